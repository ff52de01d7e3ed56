"""Word-level LIME explanations of individual predictions (Ribeiro, Singh and Guestrin, 2016)."""
