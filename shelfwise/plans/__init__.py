"""Query plan utilities shared by the operators: checkpoints, size-aware joins and skew-safe ordering."""
