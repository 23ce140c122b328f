"""Named queries and jobs.  Each public query function takes (spark, folder), reads
the input tables stored in ``folder`` and returns a DataFrame."""
