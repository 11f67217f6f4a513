"""A fake scheduler API that handles requests in-process, without network access."""

import json
import sys
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import unquote

from pyspark import cloudpickle

from headwater.sources import scheduler

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTES = scheduler.Routes(
    projects="/projects",
    page="/pages/{project_asset_id}/{environment}/{page_number}?size={size}",
    document="/documents/{pipeline_name}",
    collection="/collections/{collection_name}",
)
PROJECTS = (
    '[{"assetId":"7","name":"books","gitOrg":"data-finance"},{"assetId":"8"},null]'
)
# Maps each non-empty page to the single pipeline it contains.
PAGES = {"7/PRD/0": "a/b #1", "7/PRD/1": "flaky", "8/DEV/0": "gone"}
DOCUMENTS = {
    "a/b #1": '{"pipelineName":"a/b #1","collectionConfiguration":{"collectionName":"set"}}',
    "flaky": '{"pipelineName":"flaky"}',
    "set": '{"assetConfiguration":{"assetId":"5"}}',
}


@dataclass
class FakeScheduler:
    """Logs every request. ``flaky`` fails once, and ``faults`` maps paths to fixed responses."""

    log: Path
    faults: dict[str, tuple] = field(default_factory=dict)
    pages: dict[str, str] = field(default_factory=PAGES.copy)
    asked: set[str] = field(default_factory=set)

    def get(self, path: str) -> tuple[int | None, str | None]:
        path = path.removesuffix(f"?size={scheduler.PAGE_SIZE}")
        with self.log.open("a") as log_file:
            log_file.write(f"{path}\n")
        if path in self.faults:
            return self.faults[path]
        if path.endswith("flaky") and path not in self.asked:
            self.asked.add(path)
            return 503, "busy"
        if path == ROUTES.projects:
            return 200, PROJECTS
        if path.startswith("/pages/"):
            pipeline_name = self.pages.get(path.removeprefix("/pages/"))
            content = [{"pipelineName": pipeline_name}] if pipeline_name else []
            return 200, json.dumps(
                {"numberOfElements": len(content), "content": content}
            )
        body = DOCUMENTS.get(unquote(path.rpartition("/")[2]))
        return (200, body) if body else (404, "not found")
