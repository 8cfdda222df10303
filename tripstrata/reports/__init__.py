"""Reports on clean trips: revenue, demand over time, zones, routes and the trip network."""
