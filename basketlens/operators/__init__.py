"""``DataFrame -> DataFrame`` analyses over the clean order table."""
