"""DataFrame operators over reviews, ratings and factor models."""
