"""Stock projection and the planning queries built on it."""
