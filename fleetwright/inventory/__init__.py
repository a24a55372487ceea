"""Fleet inventory: instances, nodes, stores, jobs, settings and resource names."""
