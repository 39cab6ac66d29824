"""Flight-delay analytics and prediction on Apache Spark."""

from delayflow.workspace import Workspace

__all__ = ["Workspace"]
__version__ = "0.1.0"
