"""Project health over time and across KPIs."""
