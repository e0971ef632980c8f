"""Jobs: each function takes a Spark session and the folder holding the
stored tables and feeds, runs one unit of work, and returns its result."""
