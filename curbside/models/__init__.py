"""DataFrame transformations for the chain's marts, reports and fraud features."""
