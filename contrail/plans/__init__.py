"""Query plans over the flight tables, one function per result table."""
