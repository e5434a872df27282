"""Record linkage: find and merge duplicate identities that exact matching misses."""
