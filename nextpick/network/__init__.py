"""Next-article prediction network: architecture, storage, scoring and training."""
