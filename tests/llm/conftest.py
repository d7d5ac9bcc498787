from tests.conftest import scratch_dir, spark

__all__ = ["scratch_dir", "spark"]
