"""The boosted-tree regret model: encoding, fitting, storage, scoring and attribution."""
