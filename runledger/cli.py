"""CLI entry point: `python -m runledger COMMAND`. Arguments are derived from the signatures in `runledger.commands`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from runledger.commands import Commands, NotFound, value_type
from runledger.plans.scratch import scratch_scope
from runledger.session import session_builder
from runledger.settings import ENVIRONMENT_PREFIX, Settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a lookup finds nothing, 2 for invalid arguments."""
    arguments = vars(_build_parser(Settings.from_environment()).parse_args(argv))
    settings = Settings(
        **{setting.name: arguments.pop(setting.name) for setting in fields(Settings)}
    )
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("runledger").setLevel(logging.INFO)
    try:
        with scratch_scope():
            command(
                Commands(session_builder(settings.master).getOrCreate(), settings),
                **arguments,
            )
    except (NotFound, ValueError) as error:
        print(f"runledger: {error}", file=sys.stderr)
        return 1 if isinstance(error, NotFound) else 2
    return 0


def _build_parser(defaults: Settings) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    group = parent_parser.add_argument_group(
        "settings", f"also read from the environment, as {ENVIRONMENT_PREFIX}NAME"
    )
    for setting in fields(Settings):
        default = getattr(defaults, setting.name)
        help_text = setting.metadata["meaning"] + (
            " (%(default)s)" if default != "" else ""
        )
        group.add_argument(
            _to_flag(setting.name), type=type(default), default=default, help=help_text
        )

    parser = argparse.ArgumentParser(
        prog="runledger", description=inspect.getdoc(sys.modules["runledger"])
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            doc = inspect.getdoc(method)
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                parents=[parent_parser],
                help=doc.partition("\n")[0],
                description=doc,
            )
            _add_arguments(subparser, method)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, method: Callable) -> None:
    """Add the method's parameters to the parser: as options if they have a default, otherwise as positionals."""
    parser.set_defaults(command=method)
    for name, parameter in list(inspect.signature(method).parameters.items())[1:]:
        arg_type = value_type(parameter)
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(_to_flag(name), action="store_true")
        else:
            nargs = "+" if parameter.default == () else None
            parser.add_argument(
                _to_flag(name), type=arg_type, default=parameter.default, nargs=nargs
            )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
