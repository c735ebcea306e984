"""Models trained on trip data: travel time, delay risk, demand and clustering."""
