"""DataFrame-to-DataFrame operators.  Each is a declarative plan for Catalyst."""
