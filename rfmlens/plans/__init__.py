"""Jobs and query functions: each takes a session and the input folder, returns a DataFrame."""
