"""Order analytics: backlog, deliveries, billing, sites, kits and approximate aggregates."""
