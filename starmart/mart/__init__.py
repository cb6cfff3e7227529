"""Building the mart: staging, the stored product dimension and the restartable refresh."""
