import pytest


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, settings):
    """Run each test with ANSI mode on and off, since column functions must return the same results in both."""
    settings("spark.sql.ansi.enabled", request.param)
