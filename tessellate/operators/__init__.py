"""DataFrame-to-DataFrame operators for ratings, graphs, matrices and sketches."""
