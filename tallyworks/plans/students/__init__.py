"""Student register analytics: headcounts, scores, rankings and duplicate names."""
