"""Text toxicity scoring with gradient-boosted trees over dense features."""
