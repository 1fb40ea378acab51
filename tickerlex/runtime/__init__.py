"""Working with the cluster: the session, file systems, scratch space and placing of rows."""
