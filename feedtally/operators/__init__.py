"""DataFrame transforms that turn a raw feed into events, terms, facts and dashboard panels."""
