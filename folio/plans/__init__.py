"""Jobs that load the tables under a root folder and compose the operators."""
