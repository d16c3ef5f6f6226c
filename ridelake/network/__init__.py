"""Reports that treat routes and stops as a graph."""
