"""Jobs: each reads the staged tables under a data folder and returns one result DataFrame."""
