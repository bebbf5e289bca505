"""DataFrame-in / DataFrame-out operators of the classification workflow."""
