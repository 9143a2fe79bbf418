"""usagelab: turn device-user tables and an app-usage log into model-ready
datasets, train and score age-group models with MLlib, and evaluate them.

Everything is a DataFrame operation planned by Catalyst; nothing is collected
to the driver except tiny bounded tables (per-partition counts, fitted
scalars).
"""

from usagelab.session import get_session, ensure_checkpoint_dir, reliable_checkpoint

__all__ = ["get_session", "ensure_checkpoint_dir", "reliable_checkpoint"]
