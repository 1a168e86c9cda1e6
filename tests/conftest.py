from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from perkmill.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to catch time zone dependence."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "perkmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Create a data directory of small tables containing dirty data and edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["shared", "odd", "empty"])
def any_folder(request, odd_folder, empty_folder):
    """Parametrize a test over the shared, edge-case and empty data directories."""
    data_dirs = {
        "shared": data_folder("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def _started(spark):
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_its_siblings(request, spark, _started):
    """Run a function concurrently for all selected cases of a test and return this case's result.

    A small Spark job leaves most cores idle, so this greatly speeds up heavily parametrized tests.
    """
    pool, futures = _started

    def run(case_fn):
        if request.node not in futures:
            for item in request.session.items:
                if getattr(item, "function", None) is request.function:
                    target = inheritable_thread_target(spark)(case_fn)
                    futures[item] = pool.submit(target, **item.callspec.params)
        return futures[request.node].result()

    return run
