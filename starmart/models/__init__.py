"""Models trained on the sales history. Training and scoring both run on the cluster."""
