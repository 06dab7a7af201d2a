"""Text templates for detecting license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license label, its reference text, and the key phrases that a matching passage must contain."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_phrase_template(label: str, text: str) -> Template:
    """Create a template that must match word for word."""
    return Template(label, text, (text,))


# Name-only templates for the three most common license families.
NAME_TEMPLATES = (
    exact_phrase_template("mit", "MIT License"),
    exact_phrase_template("apache", "Apache License"),
    exact_phrase_template("gpl", "General Public License"),
)

# Distinctive sentences from license texts and standard notices, plus their common short forms.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    exact_phrase_template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    exact_phrase_template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("Lesser General Public",)),
    Template("agpl", "GNU Affero General Public License", ("Affero General Public",)),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    exact_phrase_template("cc0", "CC0 1.0"),
    exact_phrase_template("cc-by", "CC BY 4.0"),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("Commons Attribution 4.0",),
    ),
    exact_phrase_template("cc-by-sa", "CC BY-SA"),
    exact_phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    exact_phrase_template("cc-by-nc", "CC BY-NC"),
    exact_phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    exact_phrase_template("cc-by-nd", "CC BY-ND"),
    exact_phrase_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    exact_phrase_template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
