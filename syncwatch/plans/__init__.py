"""Jobs: each function takes a session and the folder holding the input tables
and returns the job's result as a DataFrame. Jobs with side effects (stores,
outboxes, logs) write under the session's working store before returning."""
