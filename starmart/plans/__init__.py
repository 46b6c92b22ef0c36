"""Job plans: reports, star builders, checks, loads and the warehouse refresh."""
