"""Jobs: each takes a session and the folder holding the tables, returns a DataFrame."""
