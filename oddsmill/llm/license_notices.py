"""License notice templates used as training data for the license classifier."""

from __future__ import annotations

from typing import NamedTuple

# Common license grant phrasings; the placeholder is the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is available under {}, see the LICENSE file for details.",
    "Distributed under the terms of {}.",
    "Copyright the authors. All rights reserved. Published under {}.",
)

# Synthetic sentences that share vocabulary with license notices but do not grant a license.
HARD_NEGATIVES = (
    "A driving license is required under the new rules.",
    "They studied at MIT and released a first version of the software.",
    "The Apache helicopter was built under license.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all human rights apply.",
    "Please cc the team by 4 and give attribution for creative work.",
    "The House of Commons met under the terms of the public agreement.",
    "The gnu is a lesser known animal of this domain.",
    "The licensed doctor was released from work, version 2.0 of the story says.",
    "Mozilla and BSD users can modify or redistribute the source of a page.",
)


class LicenseFamily(NamedTuple):
    """A license's name variants, SPDX identifier and excerpts from its text."""

    names: tuple[str, ...]
    spdx_id: str | None
    passages: tuple[str, ...] = ()

    def notices(self) -> list[str]:
        """Return complete example notices for this license."""
        return [
            template.format(name) for name in self.names for template in GRANT_TEMPLATES
        ] + self._fixed()

    def templates(self) -> list[str]:
        """Return the templates that a paragraph is matched against to confirm a prediction."""
        prefixes = ("under", "under the terms of")
        return [
            f"{prefix} {name}" for name in self.names for prefix in prefixes
        ] + self._fixed()

    def _fixed(self) -> list[str]:
        spdx_tags = [f"SPDX-License-Identifier: {self.spdx_id}"] if self.spdx_id else []
        return [*spdx_tags, *self.passages]


def _build_creative_commons_family(code: str, terms: str) -> LicenseFamily:
    names = (
        f"CC {code} 4.0",
        f"CC {code} 3.0",
        f"a Creative Commons {terms} 4.0 License",
    )
    return LicenseFamily(names, f"CC-{code}-4.0")


def _build_gnu_family(code: str, title: str) -> LicenseFamily:
    passage = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title}"
    )
    names = (
        f"the GNU {title}",
        f"the GNU {title}, version 3",
        f"the {code}",
        f"the {code}v3",
    )
    return LicenseFamily(names, f"{code}-3.0", (passage,))


# Names and opening excerpts of widely used public licenses.
LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License"),
    "Apache": LicenseFamily(
        ("the Apache License, Version 2.0", "the Apache 2.0 license"),
        "Apache-2.0",
        (
            "Licensed to the Apache Software Foundation under one or more contributor license",
        ),
    ),
    "BSD": LicenseFamily(
        ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
        "BSD-3-Clause",
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "GPL": _build_gnu_family("GPL", "General Public License"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License"),
    "MIT": LicenseFamily(
        ("the MIT License", "the MIT Licence", "an MIT-style license"),
        "MIT",
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "the MPL 2.0"),
        "MPL-2.0",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        None,
        (
            "All rights reserved.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "the Unlicense"),
        "CC0-1.0",
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}
