"""DataFrame operators: staging, unnesting, numbering, projection and validation."""
