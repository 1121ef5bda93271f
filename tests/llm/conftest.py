from tests.conftest import spark  # the shared session fixture
