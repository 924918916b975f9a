"""DataFrame-to-DataFrame operators shared by the load profiles."""
