import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from meteomart.session import create_session
from tests.physical import get_physical_plan

# Each example runs a Spark job, so examples are whole batches of inputs and shrinking is disabled.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must be able to import the library and the test transports.
    repo_root = str(Path(__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving exposes any step that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    return session


@pytest.fixture(scope="session")
def data_folder():
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plans of checkpointed or written DataFrames, which the final query plan omits."""
    plans = []
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write.fget

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "checkpoint", with_plan_capture(checkpoint))
    monkeypatch.setattr(dataframe_cls, "write", property(with_plan_capture(write)))
    return plans
