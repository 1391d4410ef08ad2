"""Message sources: stored logs, JSON Lines dumps and remote feeds."""
