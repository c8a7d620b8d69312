"""Readers and writers: the text layouts of ratings, adjacency lists and coordinate matrices."""
