"""Track the completed steps of a run so that a restart can skip them."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from retailmart.session import run_concurrently
from retailmart.sources import scratch
from retailmart.sources.files import Location

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunLog:
    """Run progress, stored in the warehouse as one marker file per completed step."""

    folder: Location

    @classmethod
    def open(cls, folder: Location, **parameters: object) -> "RunLog":
        """Start or resume a run. Completed steps are valid only for the original ``parameters``, so they must match."""
        params_file = folder / "_parameters"
        requested = json.dumps(parameters, sort_keys=True)
        if not params_file.exists():
            params_file.write_text(requested)
        elif (stored := params_file.read_text()) != requested:
            raise ValueError(
                f"{folder.name} was started with {stored}, not {requested}; run its jobs singly instead"
            )
        return cls(folder)

    def finished(self) -> set[str]:
        return {marker.name for marker in self.folder.children("[a-z]*")}

    def run(self, **steps: Callable[[], object]) -> None:
        """Run independent steps concurrently, skipping completed ones. A failed step does not stop the others."""
        finished = self.finished()
        pending = [
            partial(self._run_step, name, step)
            for name, step in steps.items()
            if name not in finished
        ]
        run_concurrently(self.folder.spark, *pending)

    def _run_step(self, name: str, step: Callable[[], object]) -> None:
        with scratch.scope():
            step()
        (self.folder / name).touch()
        _logger.info("%s: finished %s", self.folder.name, name)
