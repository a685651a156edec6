"""Licence notice templates, labelled with lowercase SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice. `text` is fuzzy-matched, but all `key_phrases` must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a licence family anywhere in a text, mapped to the family's label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence names and leading verbs used to generate the one-line notice templates.
LICENSE_NAMES = {
    "mit": "MIT License",
    "apache-2.0": "Apache License, Version 2.0",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl-2.1": "GNU Lesser General Public License, version 2.1",
    "lgpl-3.0": "GNU Lesser General Public License, version 3",
    "agpl-3.0": "GNU Affero General Public License, version 3",
    "gfdl-1.3": "GNU Free Documentation License, Version 1.3",
    "mpl-2.0": "Mozilla Public License 2.0",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "isc": "ISC License",
    "cc0-1.0": "CC0 1.0",
} | {
    f"cc-{terms}-4.0": f"CC {terms.upper()} 4.0"
    for terms in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
}
NOTICE_VERBS = ("Licensed", "Released", "Distributed")

# Name and version of each licence that uses the standard GNU notice.
GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "version 2 of"),
    "gpl-3.0": ("GNU General Public License", "version 3 of"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1 of"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3 of"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3 of"),
}

TEMPLATES = (
    *(
        LicenseTemplate(label, f"{verb} under the {name}", (name,))
        for label, name in LICENSE_NAMES.items()
        for verb in NOTICE_VERBS
    ),
    *(
        LicenseTemplate(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either {version} the License",
            (name, version),
        )
        for label, (name, version) in GNU_LICENSES.items()
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)
