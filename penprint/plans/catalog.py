"""Registry of named analyses, built from the public functions of the modules below."""

import inspect

from penprint.plans import (
    bayes,
    classifiers,
    corpus,
    estimates,
    explanations,
    live,
    loading,
    matrices,
    terms,
)
from penprint.plans.inputs import Analysis

MODULES = (
    loading,
    corpus,
    terms,
    matrices,
    estimates,
    bayes,
    classifiers,
    explanations,
    live,
)

ANALYSES: dict[str, Analysis] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
