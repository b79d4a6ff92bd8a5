"""Jobs over a folder of tables: one function per published result table."""
