"""Additional consumption and solar export analyses: alternative calendars, rollups, rankings and estimates."""
