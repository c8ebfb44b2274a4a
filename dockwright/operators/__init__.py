"""DataFrame operators: warehouse models, row-count gates and table audits."""
