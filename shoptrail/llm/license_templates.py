"""Text templates and phrases for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labeled license notice. Similar notices share a ``family``; only its best match is used."""

    family: str
    label: str
    text: str


# Phrases matched as exact word sequences, mapped to their labels.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and common short forms for each license.
_NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl-2.0": (
        "under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

# GNU license names and the notice format strings they are substituted into.
_GNU_NAMES = {
    "agpl": "GNU Affero General Public License",
    "gfdl": "GNU Free Documentation License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
}
_GNU_NOTICES = (
    "{}",
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation",
)

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate("gnu", label, notice.format(name))
        for label, name in _GNU_NAMES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate("commons", f"cc-{abbreviation}", text)
        for abbreviation, name in _CREATIVE_COMMONS_NAMES.items()
        for text in (f"CC {abbreviation}", f"Creative Commons {name}")
    ),
)
