"""Plans that build the star schemas, the serving tables and the quality reports."""
