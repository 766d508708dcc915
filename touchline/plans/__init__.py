"""Jobs: the end-to-end queries, each a function of a session and a data folder."""
