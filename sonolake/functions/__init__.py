"""Column expressions for sound levels, local time, spreadsheet cells and coordinates. All run in the JVM."""
