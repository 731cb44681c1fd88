import pytest

from tellerline.sources.warehouse import Warehouse
from tests.awkward_bank import write_empty_bank
from tests.builders import local_session
from tests.comparison import get_data_dir


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    return write_empty_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def realistic_bank():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["realistic", "awkward"])
def bank(request):
    return request.getfixturevalue(f"{request.param}_bank")
