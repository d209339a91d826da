"""Reusable DataFrame transforms."""
from quarry.operators.dedupe import dedupe_by_key
from quarry.operators.joins import join_lookup, fits_broadcast
from quarry.operators.topk import top_k_ranked
from quarry.operators.auc import roc_auc

__all__ = ["dedupe_by_key", "join_lookup", "fits_broadcast",
           "top_k_ranked", "roc_auc"]
