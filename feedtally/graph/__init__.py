"""Algorithms over the follow graph, reply chains and the hashtag graph."""
