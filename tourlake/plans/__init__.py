"""Jobs that run the operators against the warehouse in an order that keeps it consistent."""
