"""DataFrame-to-DataFrame operators and MLlib stages of the risk workload."""
