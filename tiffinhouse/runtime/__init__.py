"""What every layer needs from the cluster: a session, small files, scratch space, parallelism."""
