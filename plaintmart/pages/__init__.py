"""Scraped web pages that supplement the complaint data: conversion, snapshots, search and digests."""
