"""Jobs composed from the operators: staging, the star load, sync replays,
the warehouse run and the dashboard refresh."""
