"""Distributed training and inference for random survival forests (Ishwaran et al. 2008)."""
