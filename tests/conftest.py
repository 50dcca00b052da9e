import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.operators import skew
from footfall.session import build_session
from footfall.sources.tables import SCHEMAS
from tests import sites

OUTCOMES_KEY = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a DST time zone far from both UTC and the site's to verify that results don't depend on it.
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    return build_session("footfall tests", conf)


@pytest.fixture(scope="session")
def sample_site() -> str:
    """Return the path to four weeks of sample data for a small site."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return sites.write_site(
        tmp_path_factory.mktemp("odd"), sites.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return sites.write_site(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot key threshold to 12 rows so that small datasets exercise skew handling."""
    monkeypatch.setattr(skew, "HOT_ROWS", 12)


@pytest.fixture
def side_by_side(request):
    """Return a function that runs `check(name)` for all selected cases of a test in a thread pool.

    A single query on small tables leaves most cores idle. Each case still passes or fails independently.
    """
    futures = request.session.stash.setdefault(OUTCOMES_KEY, {})
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def run_concurrently(check) -> None:
        if request.node not in futures:
            with ThreadPoolExecutor(max_workers=5) as pool:
                futures.update(
                    {
                        case: pool.submit(check, case.callspec.params["name"])
                        for case in cases
                    }
                )
        futures[request.node].result()

    return run_concurrently
