"""Phrases and notice templates used for licence detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A template sentence from a licence.

    Related licences differ by only a word or two, so a containment threshold cannot distinguish them. A block is
    therefore labelled only if it contains all ``required`` words and none of the ``excluded`` ones.
    """

    label: str
    text: str
    required: str = ""
    excluded: str = ""


# Phrases that explicitly name a licence, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences from the standard notices and texts of common public licences.
NOTICES = (
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Notice(
        "gpl",
        "Licensed under the GNU General Public License",
        "general public",
        "lesser affero",
    ),
    Notice(
        "gpl",
        "GNU General Public License as published by the Free Software Foundation",
        "gnu",
        "lesser affero",
    ),
    Notice("lgpl", "Under the GNU Lesser General Public License", "lesser"),
    Notice("agpl", "Under the GNU Affero General Public License", "affero"),
    Notice("mpl", "Subject to the terms of the Mozilla Public License", "mozilla"),
    Notice(
        "epl",
        "Made available under the terms of the Eclipse Public License",
        "eclipse license",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    Notice("cc-by", "Licensed under CC BY", "cc", "nc sa nd"),
    Notice(
        "cc-by",
        "Creative Commons Attribution License",
        "",
        "noncommercial sharealike noderivatives noderivs",
    ),
    Notice("cc-by-sa", "Licensed under CC BY-SA", "cc sa", "nc"),
    Notice(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike License",
        "sharealike",
        "noncommercial",
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC", "cc nc"),
    Notice(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        "noncommercial",
    ),
    Notice("cc-by-nd", "Licensed under CC BY-ND", "licensed cc nd", "nc"),
    Notice(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives License",
        "noderivatives",
        "noncommercial",
    ),
    Notice("all-rights-reserved", "All rights reserved"),
)
