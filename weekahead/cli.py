"""Command-line interface: ``python -m weekahead <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from weekahead.errors import JobError
from weekahead.functions.dates import Period
from weekahead.plans import (
    audits,
    correlations,
    features,
    forecasts,
    ingest,
    models,
    panel,
    risk,
    samples,
    saved_models,
    stages,
    streams,
    studies,
    trading,
    training,
)
from weekahead.session import create_session
from weekahead.sources.outputs import Outputs
from weekahead.study import (
    FEATURE_SETS,
    MODEL_NAMES,
    SPLIT_MODES,
    STUDY_PERIOD,
    Study,
    Trading,
)

log = logging.getLogger(__name__)

_JOB_MODULES = (
    stages,
    studies,
    ingest,
    audits,
    features,
    panel,
    samples,
    correlations,
    models,
    training,
)
_JOB_MODULES += (saved_models, forecasts, trading, risk, streams)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _named_run(text: str) -> tuple[str, Study]:
    parser = argparse.ArgumentParser(prog="--run")
    parser.add_argument("name")
    _add_options(parser, ["study"])
    options = parser.parse_args(shlex.split(text))
    try:
        return options.name, _study(options)
    except JobError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _period(options: argparse.Namespace) -> Period:
    return Period(options.start, options.end - timedelta(days=1))


def _trading(options: argparse.Namespace) -> Trading:
    return Trading(options.cost, options.threshold, options.resamples, options.capital)


def _study(options: argparse.Namespace) -> Study:
    return Study(
        _period(options),
        options.features,
        options.split,
        tuple(options.models),
        _trading(options),
    )


_PERIOD_OPTIONS = {
    "start": {
        "type": date.fromisoformat,
        "default": STUDY_PERIOD.first,
        "help": "first day of the period",
    },
    "end": {
        "type": date.fromisoformat,
        "default": STUDY_PERIOD.last + timedelta(days=1),
        "help": "first day after it",
    },
}
_TRADING_OPTIONS = {
    "cost": {
        "type": float,
        "default": Trading.cost,
        "help": "cost of trading one unit, as a fraction",
    },
    "threshold": {
        "type": float,
        "default": Trading.threshold,
        "help": "long/cash invests above this prediction",
    },
    "resamples": {
        "type": int,
        "default": Trading.resamples,
        "help": "resampled futures of each series",
    },
    "capital": {
        "type": float,
        "default": Trading.capital,
        "help": "what each resampled future starts with",
    },
}
_STUDY_OPTIONS = {
    **_PERIOD_OPTIONS,
    "features": {
        "choices": FEATURE_SETS,
        "default": Study.feature_set,
        "help": "'all' adds the company figures",
    },
    "split": {
        "choices": SPLIT_MODES,
        "default": Study.split,
        "help": "how the samples are cut into sets",
    },
    "models": {
        "choices": MODEL_NAMES,
        "nargs": "+",
        "default": MODEL_NAMES,
        "help": "the models to fit",
    },
    **_TRADING_OPTIONS,
}

# Maps each job parameter to the CLI options that configure it.
_OPTIONS = {
    "restart": {
        "restart": {
            "action": "store_true",
            "help": "do all work anew instead of resuming",
        }
    },
    "since": {
        "since": {
            "type": _instant,
            "help": "take in rows received from this ISO time on (UTC unless stated)",
        }
    },
    "interval": {
        "interval": {
            "help": "keep following the input at this interval, such as '1 minute'"
        }
    },
    "date_formats": {
        "date-formats": {
            "nargs": "+",
            "help": "patterns to accept besides yyyy-MM-dd, such as 'M/d/yyyy'",
        }
    },
    "buckets": {
        "buckets": {
            "type": int,
            "help": "buckets of tickers; by default one for each shuffle partition",
        }
    },
    "kind": {"kind": {"choices": MODEL_NAMES, "help": "the model to fit"}},
    "challengers": {
        "challenger": {
            "nargs": 2,
            "action": "append",
            "metavar": ("NAME", "PATH"),
            "help": "a saved PipelineModel to score in place of the ridge regression; repeatable",
        }
    },
    "period": _PERIOD_OPTIONS,
    "trading": _TRADING_OPTIONS,
    "study": _STUDY_OPTIONS,
    "runs": {
        "run": {
            "type": _named_run,
            "action": "append",
            "help": "a name and options of run_all_stages in one argument, such as 'dear --cost 0.005'; repeatable",
        }
    },
}
# Builders for job parameters that do not map directly to a CLI option of the same name.
_ARGUMENT_BUILDERS = {
    "period": _period,
    "trading": _trading,
    "study": _study,
    "runs": lambda options: options.run and dict(options.run),
    "challengers": lambda options: options.challenger and dict(options.challenger),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public plan functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = create_session(options.master)
    job = discover_jobs()[options.job]
    try:
        if "out_dir" in _get_parameter_names(job):
            result_df = job(
                spark, options.input, options.output, **_build_job_kwargs(job, options)
            )
        else:
            result_df = Outputs(spark, options.output).write(
                f"results/{options.job}", job(spark, options.input)
            )
    except JobError as error:
        log.error("%s", error)
        return 1
    result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weekahead", description="Weekly return forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="folder for tables, models and reports"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        _add_options(subparser, _get_parameter_names(job))
    return parser


def _add_options(parser: argparse.ArgumentParser, parameters: Collection[str]) -> None:
    for parameter in parameters:
        for option, kwargs in _OPTIONS.get(parameter, {}).items():
            parser.add_argument(f"--{option}", **kwargs)


def _build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict[str, object]:
    parameters = [name for name in _get_parameter_names(job) if name in _OPTIONS]
    kwargs = {
        name: (
            _ARGUMENT_BUILDERS[name](options)
            if name in _ARGUMENT_BUILDERS
            else vars(options)[name]
        )
        for name in parameters
    }
    return {name: value for name, value in kwargs.items() if value is not None}


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
